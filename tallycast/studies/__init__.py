"""The four end-to-end workflows: exploration, forecasting, classification and regression.

Each study returns its main table and writes all other artifacts to a run folder.
"""
