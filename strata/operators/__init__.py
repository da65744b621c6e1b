"""Generic DataFrame -> DataFrame operators; keys, periods and thresholds are arguments."""
