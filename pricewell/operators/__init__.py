"""DataFrame -> DataFrame operators.  Only sinks and jobs touch storage."""
