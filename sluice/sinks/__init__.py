"""Where loads go: history tables, snapshots, staging tables and CSV files."""
