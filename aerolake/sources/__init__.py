"""I/O for landing directories, stored tables, recoverable updates and scratch storage."""
