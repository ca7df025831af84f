"""Column expressions for dates, ``timestamp_ntz`` values, money and content hashes."""
