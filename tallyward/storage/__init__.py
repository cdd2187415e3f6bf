"""Job outputs: the stored visits table, published reports, the load log and database sinks."""
