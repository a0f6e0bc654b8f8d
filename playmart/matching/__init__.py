"""Play-to-catalog matching: diagnose and resolve plays that the exact join drops or duplicates."""
