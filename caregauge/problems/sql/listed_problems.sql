-- The problems on the four checklists.
SELECT 'practical' AS item, 'practical' AS category, unnest([
    'child care', 'housing', 'insurance/financial', 'transportation', 'work/school', 'treatment decisions'
]) AS label
UNION ALL
SELECT 'family' AS item, 'family' AS category, unnest([
    'dealing with children', 'dealing with partner', 'ability to have children', 'family health issues'
]) AS label
UNION ALL
SELECT 'emotional' AS item, 'emotional' AS category, unnest([
    'depression', 'fears', 'nervousness', 'sadness', 'worry', 'loss of interest in usual activities'
]) AS label
UNION ALL
SELECT 'emotional' AS item, 'spiritual' AS category, unnest([
    'spiritual/religious concerns'
]) AS label
UNION ALL
SELECT 'physical' AS item, 'physical' AS category, unnest([
    'appearance', 'substance abuse', 'constipation', 'diarrhea', 'weight loss/gain', 'eating', 'indigestion',
    'bathing/dressing', 'getting around', 'breathing', 'changes in urination', 'fatigue', 'feeling swollen',
    'fevers', 'memory/concentration', 'mouth sores', 'nausea', 'nose dry/congestion', 'pain', 'sexual',
    'skin dry/itchy', 'sleep', 'tingling in hands/feet'
]) AS label
