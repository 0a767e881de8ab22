"""Jobs that incrementally update stored tables with new, late-arriving and corrected readings."""
