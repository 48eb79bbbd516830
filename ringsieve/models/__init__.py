"""Models for rows with a key and an ``array<double>`` feature vector. Fitting and scoring run on the executors."""
