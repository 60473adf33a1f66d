"""Toxicity scoring with weak supervision: noisy labelling functions, a label model and a linear classifier.

See Ratner et al., "Data Programming: Creating Large Training Sets, Quickly" (NeurIPS 2016).
"""
