"""Inputs and outputs: raw ratings CSV, trial logs and the matrices built from the source tables."""
