"""Writers for the cleaned tables and report files."""
