"""Reading purchases from files and external schemas, and writing results safely."""
