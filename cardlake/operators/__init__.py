"""DataFrame -> DataFrame operators: cleaning, curated marts, reports and analytics."""
