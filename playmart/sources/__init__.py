"""Input sources: JSON folders and archives, the field mapping, and folders of Parquet tables."""
