"""Scorecards, audits and calendar checks for the clinic booking bot."""
