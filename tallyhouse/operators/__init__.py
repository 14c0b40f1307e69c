"""Generic, skew-resistant DataFrame operators with no invoice-specific logic."""
