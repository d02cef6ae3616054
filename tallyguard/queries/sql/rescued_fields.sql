SELECT * FROM landed_fields WHERE reason IS NOT NULL AND value IS NOT NULL
