"""Generic DataFrame operators for index-event cohort analytics."""
