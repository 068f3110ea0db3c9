"""Spending analysis: library cost relative to playtime."""
