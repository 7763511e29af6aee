"""End-to-end jobs: each reads a data folder, runs operators and returns a DataFrame.

Jobs whose purpose includes persisting results write them under a fresh run
folder (see ``seriesflow.session``) and return the stored rows read back.
"""
