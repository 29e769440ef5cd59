"""Generic DataFrame operators, independent of the work item schema."""
