"""Writers: keyed upserts into file tables and database targets."""
