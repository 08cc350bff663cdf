"""Writers for archives, member tables and CSV predictions."""
