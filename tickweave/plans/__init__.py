"""ETL jobs and the three pipeline entry points that orchestrate them."""
