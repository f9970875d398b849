"""Landing tables, landed-file catalog and routing, raw-file landing and CSV reading."""
