"""Batch jobs that build and write a cost estimate from raw logs and prices.

accounting logs ── normalize ──► jobs ─────────┐
                                               ├── estimate ──► cost per job
price list and quotes ── pricing ──► sheets ───┘
"""
