"""Table definitions, storage layer and setup jobs for the data lake."""
