"""Column functions for paths, images, tensors and logits."""
