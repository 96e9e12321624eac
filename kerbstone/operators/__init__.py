"""Generic DataFrame operators that take column names and contain no trip or housing logic."""
