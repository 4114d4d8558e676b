"""Table-level jobs: cleaners, the model layer, reports and analyses."""
