"""Orders, order events and sales reports."""
