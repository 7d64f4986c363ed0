"""Writers for the session, summary and chamber datasets."""
