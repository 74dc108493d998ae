"""Detect personal data (PII) with exact patterns and a skip-chain conditional random field."""
