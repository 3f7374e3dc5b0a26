"""Models of class size, enrolment and the social index, all trained on the cluster over every usable row."""
