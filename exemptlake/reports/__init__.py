"""Standard user-facing reports: search, profiles, briefs, views and the personnel report."""
