"""Transform manually entered spreadsheet rows into a cleaned, typed table."""
