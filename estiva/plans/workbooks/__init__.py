"""Jobs that read cells from arbitrary workbooks and convert their sheets to CSV."""
