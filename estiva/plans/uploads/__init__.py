"""Validate uploads and load them into a table in atomic batches.

An upload has the fields ``coluna_1`` (a date), ``coluna_2`` (free text), ``coluna_3`` (an amount)
and ``cpf`` (an 11-digit taxpayer number).
"""
