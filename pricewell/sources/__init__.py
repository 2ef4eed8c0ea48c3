"""Reading landed inputs with declared schemas, and writing the service's tables."""
