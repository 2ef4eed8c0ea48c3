"""Column-level helpers: time arithmetic, exact decimal means, percent changes,
and the JSON payload classifier.  All are built-in Spark expressions, so they
stay inside whole-stage code generation."""
