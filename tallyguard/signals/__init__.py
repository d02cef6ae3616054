"""Batch fraud signals: amounts, frequency, countries, logins, rules and shared attributes."""
