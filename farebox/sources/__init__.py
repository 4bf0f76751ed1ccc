"""Reading the ticket export and writing the tables derived from it."""
