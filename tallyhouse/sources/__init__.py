"""I/O for landed CSV files, warehouse tables and scratch space."""
