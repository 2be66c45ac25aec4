"""Column helpers shared by the reports: dates and times, text matching and normalisation."""
