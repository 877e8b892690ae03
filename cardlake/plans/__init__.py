"""End-to-end jobs: raw folder in, DataFrame (and published Parquet) out."""
