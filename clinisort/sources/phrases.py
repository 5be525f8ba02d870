"""Built-in phrases for synthetic abstracts. They are fictional and describe no real patient or treatment."""

# Sentence templates and placeholder values shared by all classes.
SHARED_PHRASES = {
    "demographics": (
        "The clinic saw a {sex}, {age}, about",
        "A {sex} who had just turned {age} mentioned",
        "The family doctor sent us a {sex} of {age} because of",
    ),
    "staging": (
        "which the team classed as {stage}",
        "recorded as {stage} at the case meeting",
    ),
    "followup": (
        "The next visit is due in {months} months",
        "After {months} months nothing new had appeared",
    ),
    "age": tuple(str(years) for years in range(30, 86)),
    "sex": ("man", "woman"),
    "size": tuple(str(millimetres) for millimetres in range(6, 60, 3)),
    "stage": ("local", "regional", "distant"),
    "months": ("three", "six", "twelve"),
}

# Class-specific phrase lists, indexed by label.
CLASS_PHRASES = (
    {
        "symptoms": (
            "a collar that had grown tight",
            "a voice that tired quickly",
            "a lump that moved on swallowing",
        ),
        "imaging": (
            "A neck scan picked up {size} mm of firm thyroid tissue",
            "One thyroid lobe was {size} mm wider",
        ),
        "pathology": (
            "Cells drawn by needle looked papillary",
            "The slides had a follicular pattern",
        ),
        "treatment": (
            "Surgeons took out the whole gland",
            "Iodine was given, then daily hormone tablets",
        ),
    },
    {
        "symptoms": (
            "dark stools since the winter",
            "cramps after most meals",
            "bowels that had become irregular",
        ),
        "imaging": (
            "The endoscope met a growth of {size} mm in the colon",
            "The sigmoid narrowed over {size} mm",
        ),
        "pathology": (
            "The snared polyp had turned malignant",
            "Glands had grown through the bowel wall",
        ),
        "treatment": (
            "A length of colon was removed and rejoined",
            "A stoma was kept until the bowel had healed",
        ),
    },
    {
        "symptoms": (
            "a cough that outlasted two colds",
            "getting winded on the stairs",
            "streaks in the sputum",
        ),
        "imaging": (
            "A chest film caught a shadow of {size} mm",
            "One lung held a spot of {size} mm near the apex",
        ),
        "pathology": (
            "Washings from the bronchus held squamous cells",
            "The airway sample was of the small cell kind",
        ),
        "treatment": (
            "Part of the lung was taken out",
            "The chest was irradiated and smoking given up",
        ),
    },
)
