"""Reusable DataFrame operators: cleaning, profiling, calendars, interval counts, EDA."""
