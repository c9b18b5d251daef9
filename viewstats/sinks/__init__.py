"""Writers for report series."""
