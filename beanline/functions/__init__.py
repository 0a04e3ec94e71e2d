"""Column functions: event time, calendar parts, rounding, labels, text parsing and record codecs."""
