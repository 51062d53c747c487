"""Sales totals, rankings and models built from point-of-sale lines, CSV files and workbooks."""
