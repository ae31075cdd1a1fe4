"""Structured Streaming jobs: conversion, scoring and matrix upkeep as data arrives.

Every stream reads a folder of arriving files with a fixed schema and keeps
its progress in a checkpoint folder. Outputs are written per micro-batch
into a folder named after the batch id, overwritten on replay, or through
the exactly-once file sink, so a restarted stream neither loses nor repeats
input.
"""
