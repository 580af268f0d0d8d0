"""Data splitting, encoding, model fitting, blending and scoring. All fitting uses training rows only."""
