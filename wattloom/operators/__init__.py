"""Generic DataFrame operators and fitted transformers, with no telemetry-specific logic."""
