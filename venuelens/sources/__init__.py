"""Readers for the fact tables and for uploaded workbook rows."""
