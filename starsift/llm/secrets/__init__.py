"""Secret detection in text, using regular expressions and a conditional random field (CRF).

``patterns``  regular expressions for known credential formats
``tokens``    tokenization and token shape, context and file features
``crf``       linear-chain CRF with forward-backward training and Viterbi decoding
``examples``  labelled training data, built by injecting synthetic credentials into real texts
``scan``      Spark operators to fit a tagger and to find and redact secrets
"""
