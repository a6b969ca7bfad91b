"""Generic DataFrame operators that Spark lacks. None requires a group to fit in a single task."""
