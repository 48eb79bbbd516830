"""Behavioural features from order sequences and from comparing orders within and across devices."""
