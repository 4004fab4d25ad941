"""Graph algorithms over tables of ``(src, dst)`` edges.

Each algorithm runs to convergence and checkpoints every iteration to shared storage, so losing an executor only
requires rerunning its current tasks.
"""
