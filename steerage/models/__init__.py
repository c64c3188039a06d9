"""Learners that train on distributed tables: L1 logistic regression and its bagged
ensemble, MLlib tree ensembles with class weights, extremely randomized trees and
real-valued boosted stumps."""
