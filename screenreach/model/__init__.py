"""The receptiveness model: features, folds, oversampling, boosted trees and their evaluation."""
