"""DataFrame -> DataFrame operators over bar, snapshot and trade tables."""
