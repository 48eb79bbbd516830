"""Skew-resistant distributed operators that are independent of the booking domain."""
