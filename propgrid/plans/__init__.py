"""Jobs: each function takes the session and the folder of input tables and returns a DataFrame.

The jobs chain the operators into the pipeline stages: prepare the records,
learn the condition model, complete the ratings and publish scorecards.
"""
