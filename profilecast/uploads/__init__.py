"""Conversion of contact file rows into attribute records for the destination service."""
