"""Whole jobs, one package per subject.

A job is a function of a session and a data folder that returns its main result. Jobs that publish
tables take an ``out_dir``; see :mod:`marketloom.sources.stored` for how to read them. Beside each
``jobs`` module, ``sql`` states the same results in plain DuckDB SQL, and the tests compare the two.
"""
