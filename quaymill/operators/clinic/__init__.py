"""Operators for booking bot conversations and clinic calendars."""
