"""Incremental maintenance of stored tables from order updates, avoiding a full reload.

An order's latest version is the update with the greatest export time, with ties broken by the greatest update id.
Any update supersedes the original export, so out-of-order or duplicate delivery does not affect the result.
"""
