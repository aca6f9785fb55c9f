"""The live feed: parsing, exactly-once logging, per-date route totals and the live board."""
